"""Report operators: each takes a RetailTables bundle and returns a lazy DataFrame."""
