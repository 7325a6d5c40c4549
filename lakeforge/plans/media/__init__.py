"""Video-platform warehouse: staging views, core tables, marts, reports, tests."""
