"""Cohort, proposal funnel, activity and spend analyses that supplement the main report."""
