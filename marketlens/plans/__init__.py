"""The jobs: staging, star-schema loads, data quality, exploration, reports,
clickstream, customer segmentation and recommendations."""
