"""Models trained on historical data only. The solution (ground truth) is never used for training."""
