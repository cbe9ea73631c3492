"""Default school years for jobs."""

# The year of the questionnaire that is due.
REPORTING_YEAR = 2014

# The following year, which analysts review before it is reported.
REVIEW_YEAR = 2015

# Assumed submission timestamp for the reporting year's figures.
SUBMITTED_AT = f"{REPORTING_YEAR + 1}-01-01 00:00:00"
