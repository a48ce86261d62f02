"""Column-level helpers: JSON decoding, UTC time parts, text rules and shares.

Every helper returns a native ``Column`` expression so it stays inside
whole-stage code generation; none of them is a Python UDF.
"""
