"""Batch question answering: answer tables of free-text questions with computed metrics and cited passages."""
