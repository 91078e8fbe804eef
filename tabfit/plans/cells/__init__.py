"""Principal component analysis (PCA) of tissue samples and other unlabelled vectors."""
