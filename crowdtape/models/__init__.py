"""Models trained on forum data: scoring, forecasting, author segmentation and ticker semantics."""
