"""DataFrame transformations. Rows are always joined by key, never by position."""
