"""Reports, attribution and audience estimates from the advertiser's own event log."""
