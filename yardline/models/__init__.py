"""Models of future player value: dataset splitting, feature scaling, training and evaluation."""
