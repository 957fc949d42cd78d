"""Jobs that find related products and duplicate customers."""
