"""The football pipeline: Bronze -> Silver -> Gold, and the reports and audits built on it."""
