"""History tables for students, teachers and attempt statuses."""
