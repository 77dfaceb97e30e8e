"""Reports that detect patterns in an order dataset."""
