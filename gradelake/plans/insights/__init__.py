"""Additional reports on application health, exams and engagement."""
