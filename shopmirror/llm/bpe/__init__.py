"""Byte-level BPE: encoding, decoding and incremental token counting."""
