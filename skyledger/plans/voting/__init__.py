"""Analysis of volunteer classifications by source, subject and volunteer."""
