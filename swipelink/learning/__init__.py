"""Evaluate and train match rules using clerical review labels or unlabelled logs."""
