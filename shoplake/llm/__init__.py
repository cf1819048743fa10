"""Operators that prepare text for language-model training: deduplication, decontamination,
classifiers, licence and URL checks, nearest neighbours and source mixing."""
