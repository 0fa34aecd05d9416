"""Lead funnel, marketing attribution and lead scoring jobs for Apache Spark."""
