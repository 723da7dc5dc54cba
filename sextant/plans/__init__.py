"""The analyses, one module per subject, each query a DataFrame plan."""
