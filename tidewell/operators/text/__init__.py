"""Text cleaning, features, classifiers and keyphrase extraction."""
