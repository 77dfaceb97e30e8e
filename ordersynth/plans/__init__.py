"""Jobs that build and maintain dimensions and order datasets from raw shop data."""
