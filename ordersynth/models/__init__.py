"""Models trained on products and orders to tune the generator and evaluate its output."""
