"""Writers: CSV files and folders in Python ``csv`` dialects."""
