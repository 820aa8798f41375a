"""Writers: catalog tables, exports and staged rewrites."""
