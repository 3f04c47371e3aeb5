"""Training and scoring: MLlib classifiers and a data-parallel frame autoencoder."""
