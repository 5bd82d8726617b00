-- Whatever the batches, the stream must end at the monthly view.
SELECT * FROM $monthly_kpis
