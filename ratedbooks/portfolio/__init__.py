"""Portfolio analytics on the reported figures across borrowers and years."""
