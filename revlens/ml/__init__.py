"""MLlib pipelines: rating prediction, reviewer segmentation, rating forecasts."""
