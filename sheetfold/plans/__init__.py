"""End-to-end jobs: the weekly datasets, listing and quality reports, and analyses built on them."""
