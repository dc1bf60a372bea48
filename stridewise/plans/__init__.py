"""End-to-end plans: the award pipeline, its reports and the runnable jobs."""
