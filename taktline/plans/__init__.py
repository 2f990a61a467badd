"""End-to-end jobs that compose operators and publish their tables atomically."""
