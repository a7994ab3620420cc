"""Building blocks shared by the reports: dimension lookups, single-scan
reshaping, ordered lists, skew-safe top-k and graph iterations."""
