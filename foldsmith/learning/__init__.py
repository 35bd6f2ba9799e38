"""Learners and feature stages that fit all folds and hyperparameters in shared table scans."""
