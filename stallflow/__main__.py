from stallflow.cli import main

main()
