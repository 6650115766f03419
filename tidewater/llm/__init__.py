"""Preparation of language-model training data: personal-data detection, chat
formatting, duplicate removal at document, line and passage level, benchmark
decontamination, quality filtering, main-text extraction and source mixing."""
