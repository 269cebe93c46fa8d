"""DataFrame transformations for dashboard tiles and reports."""
