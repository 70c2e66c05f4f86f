"""End-to-end jobs: ingesting, appending, replacing and rebuilding studies,
and jobs over folders of result tables."""
