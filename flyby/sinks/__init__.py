"""Writers: layer tables, exports, landed raw files and the relational table."""
