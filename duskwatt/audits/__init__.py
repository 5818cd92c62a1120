"""Data quality audits of billing and inventory data, so that data owners can fix issues at the source."""
