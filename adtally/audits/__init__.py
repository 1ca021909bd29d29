"""Data quality audits that show where loads drop, duplicate or mislabel spend and installs."""
