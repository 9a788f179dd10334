"""End-to-end jobs for the exam-score and loan-repayment tasks, from input tables to a report directory."""
