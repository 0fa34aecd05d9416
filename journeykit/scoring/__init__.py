"""Lead scoring: feature engineering, two conversion models, evaluation and explainability."""
