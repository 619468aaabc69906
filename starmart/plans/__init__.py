"""Dimensional builders, warehouse rules and the models built on them."""
