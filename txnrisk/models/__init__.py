"""Feature engineering, boosted trees and hyperparameter search as Spark ML pipeline stages."""
