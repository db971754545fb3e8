"""Model training and inference: least squares, support vector classifiers, decision trees and baselines."""
