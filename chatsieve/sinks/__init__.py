"""Writers: MIME mail dumps."""
