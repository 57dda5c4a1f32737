"""Float text against an independent shortest round-trip rendering."""

import numpy as np
import pandas as pd

from cityflow.functions.render import java_float_text


def _shortest(x: np.float32) -> str:
    if np.isnan(x):
        return "NaN"
    a = abs(float(x))
    if a == 0 or 1e-3 <= a < 1e7:
        s = np.format_float_positional(x, unique=True, trim="0")
        return s + "0" if s.endswith(".") else s
    m, e = np.format_float_scientific(x, unique=True, trim="0", exp_digits=1).split("e")
    return (m + "0" if m.endswith(".") else m) + "E" + str(int(e))


def test_matches_shortest_text(spark):
    rng = np.random.default_rng(7)
    bits = np.concatenate([
        rng.integers(0x3A800000, 0x4B000000, 3000, dtype=np.uint32),   # about 1e-3 .. 8e6
        rng.integers(0x4B189680, 0x7F000000, 3000, dtype=np.uint32),   # 1e7 and above
        rng.integers(0x30000000, 0x3A800000, 1000, dtype=np.uint32),   # below 1e-3
    ])
    powers = np.float32(2.0) ** np.arange(-126, 128, dtype=np.float32)
    values = np.concatenate([powers, bits.view(np.float32), -bits[:500].view(np.float32),
                             np.array([1e7, 9999999.0, 0.001, 5e-4], dtype=np.float32)])
    df = spark.createDataFrame(pd.DataFrame({"v": values.astype(np.float64)})).selectExpr("cast(v as float) as v")
    # NaN is built in SQL: converting pandas through Arrow would turn it into null.
    df = df.union(spark.sql("SELECT CAST('NaN' AS FLOAT) AS v"))
    values = np.append(values, np.float32(np.nan))
    got = [r.t for r in df.select(java_float_text("v").alias("t")).collect()]
    want = [_shortest(np.float32(v)) for v in values]
    bad = [(float(v), g, w) for v, g, w in zip(values, got, want) if g != w]
    assert not bad, bad[:5]
