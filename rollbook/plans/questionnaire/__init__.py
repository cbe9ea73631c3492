"""The annual statistical questionnaire: eight sheets of student and teacher counts."""
