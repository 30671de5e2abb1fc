"""End-to-end plans: the decoded form, the treatment summary, reports, extracts and upserts."""
