"""DataFrame -> DataFrame operators. Each works on batch and on streaming input unless
its docstring says otherwise."""
