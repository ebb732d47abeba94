"""Writers: CSV ledger exports, journal text, published report datasets."""
