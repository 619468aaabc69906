"""A second model on the same builder: orders with customer and nation dimensions."""
