"""DataFrame -> DataFrame building blocks that know nothing of table locations."""
