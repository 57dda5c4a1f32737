"""Readers, writers and codecs: tables, ride CSV lines, topic payloads, files and topics."""
