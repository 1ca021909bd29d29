"""Ad accounts, their manager hierarchy and their active date ranges."""
