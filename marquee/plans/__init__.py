"""End-to-end jobs over a data folder: vote store, ratings job, actor ranking, audits."""
