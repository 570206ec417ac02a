"""Statistical and predictive models fitted on the monthly close and the chat log."""
