"""Text corpus preprocessing for language model training. Nothing else in lurescan depends on this subpackage."""
