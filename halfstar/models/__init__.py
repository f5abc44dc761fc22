"""Rating predictors: fitting, tuning, scoring and recommending."""
