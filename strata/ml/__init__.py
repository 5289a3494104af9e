"""MLlib feature pipelines, models, evaluation and tuning."""
