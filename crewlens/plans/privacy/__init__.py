"""Privacy jobs: personal data erasure and de-identified data release."""
