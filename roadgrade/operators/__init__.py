"""Schema-agnostic DataFrame operators. None of them references a column of the accident dataset."""
