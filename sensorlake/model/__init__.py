"""Isolation Forest (Liu, Ting and Zhou, 2008) with sampling, training and scoring on Spark."""
