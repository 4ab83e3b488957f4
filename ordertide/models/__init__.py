"""Models of per-line order quantity, and inference with a pretrained sentiment classifier."""
