"""Generic, skew-resistant DataFrame operators with no dependency on areas or batches."""
