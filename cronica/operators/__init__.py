"""DataFrame-in, DataFrame-out operators: reports, cleaning, text, geocoding, feeds, pages and ML."""
